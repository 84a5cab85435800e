"""The best lineups of one pool of players, found by combining arrays of partial lineups.

A pool reaches this module after Spark has pruned and gathered its players. Partial
lineups are kept only while fewer than ``k`` others of as many players cost no more and
rank better (see lineups.py for why that is exact).
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations
from math import comb, inf
from typing import NamedTuple

import numpy as np

#: So many pairs of partial lineups are held in memory at once.
PAIRS_AT_ONCE = 250_000
#: Players of a position are taken together until there are more choices from them than this.
LISTED_CHOICES = 200
#: With fewer rows, choosing some before they are put in order saves no time.
MANY_ROWS = 1000
#: Partial lineups completed before the search looks whether the others can still win.
FIRST_COMPLETED = 32
#: Below any difference of scores: stands for an exchange that is not possible.
NO_GAIN = -2 ** 62
#: So many players are searched at once; of more, the most promising ones are searched first.
FEW_PLAYERS = 32
#: At most so many prices of salary are tried; the best one is mostly found after fewer than ten.
MOST_PRICES = 20


class Partial(NamedTuple):
    """Partial lineups, one for each column. members holds a bit for each player, the
    first player's being the highest, so that of two equally large lineups the one whose
    ids come first has the larger number."""
    salary: np.ndarray
    score: np.ndarray
    count: np.ndarray
    members: np.ndarray

    def take(self, rows: np.ndarray) -> Partial:
        return Partial(*(column[..., rows] for column in self))

    def joined(self, rows: np.ndarray, other: Partial, others: np.ndarray) -> Partial:
        return Partial(*(a[..., rows] + b[..., others] for a, b in zip(self, other)))


def _together(parts: list[Partial]) -> Partial:
    return Partial(*(np.concatenate(columns, axis=-1) for columns in zip(*parts)))


def _best_first(parts: Partial) -> np.ndarray:
    """The order of lineups: highest score, then least salary, then first ids."""
    return np.lexsort((*~parts.members[::-1], parts.salary, -parts.score))


def _packed(key: np.ndarray, salary: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, int] | None:
    """One number for each row that sorts by key, then salary, then highest score, and how
    many of its bits hold the score. None if salaries have fractions or it takes too many bits."""
    cost = (salary - salary.min()).astype(np.int64)
    bits = (int(score.max()) - int(score.min())).bit_length()
    costs = int(cost.max()) + 1
    if (int(key.max()) + 1) * costs >= 2 ** (62 - bits) or not (cost + salary.min() == salary).all():
        return None
    return ((key * costs + cost) << bits) + (score.max() - score), bits


def _first_of_each(values: np.ndarray, bits: int, k: int) -> np.ndarray:
    """The rows with fewer than k others that have a lower value and differ only in the last bits.

    Sorting numbers alone is many times faster than finding the order of rows."""
    groups = int(values.max() >> bits) + 1
    if groups > len(values):
        return np.arange(len(values))
    ordered = np.sort(values)
    first = np.searchsorted(ordered, np.arange(groups + 1) << bits)
    last = np.minimum(first[:-1] + k, first[1:]) - 1  # groups without rows are never looked up
    return np.flatnonzero(values <= ordered[last][values >> bits])


def _best_at_each_salary(key: np.ndarray, salary: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The rows with fewer than k others of equal key and salary and a higher score, and
    perhaps more."""
    packed = _packed(key, salary, score) if len(key) > MANY_ROWS else None
    return np.arange(len(key)) if packed is None else _first_of_each(*packed, k)


@cache
def _choices(players: int, most: int) -> np.ndarray:
    """All choices of up to most of so many players, one in each column; places that
    stay empty hold the number of players."""
    rows = [[*chosen, *[players] * (most - count)]
            for count in range(most + 1) for chosen in combinations(range(players), count)]
    return np.array(rows).T


def _undominated(parts: Partial, key: np.ndarray, k: int) -> np.ndarray:
    """The rows with fewer than k others of equal key that cost no more and rank better.

    By salary, then best first, those others are the earlier rows of at least its score,
    so a row stays if its score is above the k-th highest before it."""
    if len(key) <= k:
        return np.arange(len(key))
    packed = _packed(key, parts.salary, parts.score)
    order = np.lexsort((-parts.score, parts.salary, key)) if packed is None else np.argsort(packed[0])
    keys, salary, score = key[order], parts.salary[order], parts.score[order]
    same = (keys[1:] == keys[:-1]) & (salary[1:] == salary[:-1]) & (score[1:] == score[:-1])
    if same.any():  # only these are compared by their ids
        tied = np.append(same, False) | np.append(False, same)
        run, rows = np.cumsum(np.append(False, ~same))[tied], order[tied]
        if len(rows) > MANY_ROWS:
            # Of equal rows only the k first can stay. Most others are told by the players of the lowest ids.
            number = np.cumsum(np.append(0, run[1:] != run[:-1]))
            bits = 62 - int(number[-1]).bit_length()
            lowest = (~parts.members[0, rows] >> np.uint64(64 - bits)).astype(np.int64)
            kept = _first_of_each((number << bits) + lowest, bits, k)
            if 2 * len(kept) < len(rows):
                rows = np.concatenate([order[~tied], rows[kept]])
                return rows[_undominated(parts.take(rows), key[rows], k)]
        order[tied] = rows[np.lexsort((*~parts.members[::-1, rows], run))]
    group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
    if (int(score.max()) - int(score.min()) + 1) * (int(group[-1]) + 1) >= 2 ** 62:
        score = np.unique(score, return_inverse=True)[1]
    # Later groups have higher values, so that earlier groups never count.
    value = score - score.min() + group * (score.max() - score.min() + 1)
    best = value
    for _ in range(k):
        before = np.concatenate([[-1], np.maximum.accumulate(best)[:-1]])
        best = np.minimum(value, before)
    return order[value > before]


def useful_players(players: Partial, positions: np.ndarray, key: np.ndarray, rules: list[tuple[int, int]],
                   k: int) -> np.ndarray:
    """The rows of players who can be in one of the k best lineups. A player can always be
    replaced if there are so many better and cheaper ones of equal position and key."""
    kept = []
    for number, (_, most) in enumerate(rules):
        rows = np.flatnonzero((positions == number) & (players.salary == players.salary))
        kept.append(rows[_undominated(players.take(rows), key[rows], most + k - 1)])
    return np.sort(np.concatenate(kept))


def _common_divisor(salary: np.ndarray) -> int:
    """Of all salaries; 1 if some are no whole numbers."""
    known = salary[~np.isnan(salary)]
    if not (np.abs(known) < 2 ** 53).all() or (known % 1).any():
        return 1
    return max(1, int(np.gcd.reduce(known.astype(np.int64))))


class Relaxed(NamedTuple):
    """Highest sums of worth by number of players, with the salary and the players that reach them."""
    worth: list[float]
    salary: list[float]
    players: list[tuple[int, ...]]

    @classmethod
    def of(cls, worth: np.ndarray, salary: np.ndarray, rows: np.ndarray, least: int, most: int) -> Relaxed:
        """Of one position, with least to most players."""
        best = rows[np.argsort(-worth[rows], kind="stable")[:most]]
        empty = [-inf] * (most + 1)
        sums, costs, players = list(empty), [0.0] * (most + 1), [()] * (most + 1)
        total = cost = 0.0
        for count in range(len(best) + 1):
            if count:
                total, cost = total + float(worth[best[count - 1]]), cost + float(salary[best[count - 1]])
            if count >= least:
                sums[count], costs[count], players[count] = total, cost, tuple(best[:count].tolist())
        return cls(sums, costs, players)

    def joined(self, other: Relaxed, size: int) -> Relaxed:
        """Of both together, with up to size players."""
        found = Relaxed([-inf] * (size + 1), [0.0] * (size + 1), [()] * (size + 1))
        for mine, worth in enumerate(self.worth[:size + 1]):
            if worth == -inf:
                continue
            for theirs, more in enumerate(other.worth[:size + 1 - mine]):
                if worth + more > found.worth[mine + theirs]:
                    found.worth[mine + theirs] = worth + more
                    found.salary[mine + theirs] = self.salary[mine] + other.salary[theirs]
                    found.players[mine + theirs] = self.players[mine] + other.players[theirs]
        return found


class Reach(NamedTuple):
    """What a lineup must be worth to be among the best. A player is worth their score less
    ``price`` times their salary, and a partial lineup can't gain more than the best worth of
    the places left. By number of players, rest holds that for what follows each position, others
    for all other positions, and open for these and more players of the position itself."""
    price: float
    needed: float
    rest: list[np.ndarray]
    others: list[np.ndarray]
    open: list[np.ndarray]

    def possible(self, parts: Partial, left: np.ndarray) -> np.ndarray:
        """The rows that can be among the best if left holds the best worth of the places left."""
        return np.flatnonzero(parts.score - self.price * parts.salary + left >= self.needed)


class PoolSearch:
    """One search. positions holds the number of each player's position in ``rules``,
    (minimum, maximum) counts in the order in which positions are joined. marks has a row
    for each set of players of whom a lineup may hold at most ``limit``. Players come in
    the order of their ids."""

    def __init__(self, positions: np.ndarray, salary: np.ndarray, score: np.ndarray, rules: list[tuple[int, int]],
                 size: int, cap: float, k: int, marks: np.ndarray | None = None, limit: int = 0):
        #: Salaries are held in units of their common divisor, so that few different ones are told apart.
        self.unit = _common_divisor(salary)
        salary, cap = salary / self.unit, cap / self.unit
        self.rules, self.size, self.cap, self.k, self.limit = rules, size, cap, k, limit
        marks = np.zeros((0, len(salary)), bool) if marks is None else marks.astype(bool)
        marked = np.zeros(len(salary), np.int64)
        for row in marks:
            marked = np.unique(marked * 2 + row, return_inverse=True)[1]
        places = np.arange(len(salary), dtype=np.uint64)[None, ::-1]
        players = Partial(salary, score, np.ones(len(salary), np.int64), places)
        #: The numbers of the players left, whom the bits of members stand for.
        self.players = useful_players(players, positions, marked, rules, k)
        place = np.arange(len(self.players))
        bits = np.zeros((len(place) // 64 + 1, len(place)), np.uint64)
        bits[place // 64, place] = np.uint64(1) << (63 - place % 64).astype(np.uint64)
        self.marked = [np.bitwise_or.reduce(bits[:, row], axis=1)[:, None] for row in marks[:, self.players]]
        self.singles = players.take(self.players)._replace(members=bits)
        self.positions = positions[self.players]
        # Players of negative salary can still join what is above the cap.
        self.open_cap = cap - size * min(0.0, self.singles.salary.min(initial=0.0))
        self.reach: Reach | None = None

    def _relaxed(self, price: float) -> tuple[np.ndarray, list[Relaxed]]:
        """The worth of every player, and each position's best sums."""
        worth = self.singles.score - price * self.singles.salary
        return worth, [Relaxed.of(worth, self.singles.salary, rows, *rule) for rows, rule in zip(self.places, self.rules)]

    def _price(self) -> tuple[float, list[tuple[int, ...]]]:
        """The price of salary under which the worth of the best lineup of any salary comes closest
        to the score of the best one within the cap, and lineups within the cap met on the way.

        For each lineup, score + price * (cap - salary) is a line over the price, and the bound
        is the highest of them. Its lowest point is where a lineup above the cap meets one below."""
        def best(price: float) -> tuple[float, float, tuple[int, ...]]:
            found = reduce(lambda a, b: a.joined(b, self.size), self._relaxed(price)[1])
            return found.worth[self.size], found.salary[self.size], found.players[self.size]

        score, salary, players = best(0.0)
        if score == -inf or salary <= self.cap:
            return 0.0, [players] if players else []
        # At this price any saving outweighs all scores.
        steps = np.diff(np.unique(self.singles.salary))
        high = self.size * (float(np.ptp(self.singles.score)) + 1) / float(steps.min(initial=1.0))
        worth, cheapest, players = best(high)
        if cheapest > self.cap:
            return 0.0, []
        above, below, found = (score, salary), (worth + high * cheapest, cheapest), [players]
        price = high
        for _ in range(MOST_PRICES):
            price = max(0.0, (above[0] - below[0]) / (above[1] - below[1]))
            worth, salary, players = best(price)
            line = worth + price * salary, salary
            if line[1] in (above[1], below[1]):
                break
            if salary > self.cap:
                above = line
            else:
                below = line
                found.append(players)
        return price, found

    def _known(self, lineup: tuple[int, ...]) -> float:
        """The score that k lineups reach, which are found from one by exchanging single players."""
        score, salary = self.singles.score, self.singles.salary
        # Sums with fractions may round differently in the search, so they keep away from the cap.
        cap = self.cap - (1e-6 if (salary % 1).any() else 0)
        members = np.array(lineup)
        if salary[members].sum() > cap:
            return -inf
        while True:
            room = cap - salary[members].sum()
            gain = score - score[members, None]
            fits = (self.positions == self.positions[members, None]) & (salary - salary[members, None] <= room)
            fits[:, members] = False
            gain = np.where(fits, gain, NO_GAIN)
            at = int(gain.argmax())
            if gain.flat[at] <= 0:
                break
            members[at // len(score)] = at % len(score)
        total = int(score[members].sum())
        if self.k == 1:
            return total
        others = np.partition(gain, gain.size - self.k + 1, axis=None)[gain.size - self.k + 1] if gain.size >= self.k else NO_GAIN
        return total + int(others) if others > NO_GAIN else -inf

    def _narrow(self) -> None:
        """Leave out players with whom no lineup can be among the k best."""
        self.places = [np.flatnonzero(self.positions == number) for number in range(len(self.rules))]
        price, lineups = self._price()
        needed = max(map(self._known, lineups[-2:]), default=-inf)
        if needed == -inf:
            return
        worth, sums = self._relaxed(price)
        nobody = Relaxed([0.0], [0.0], [()])
        rest = [nobody]
        for part in sums[:0:-1]:
            rest.append(rest[-1].joined(part, self.size))
        rest.reverse()
        # The highest score of a lineup with each player, were any salary allowed at this price.
        bounds, before, other, opened = np.full(len(worth), -inf), nobody, [], []
        for number, (rows, part) in enumerate(zip(self.places, sums)):
            others, (least, most) = before.joined(rest[number], self.size), self.rules[number]
            more = Relaxed.of(worth, self.singles.salary, rows, 0, most)
            other.append(np.array(others.worth))
            opened.append(np.array(others.joined(more, self.size).worth))
            ordered = np.sort(worth[rows])[::-1]
            for count in range(max(1, least), min(len(rows), most, self.size) + 1):
                joined = ordered[:count - 1].sum() + np.minimum(worth[rows], ordered[count - 1])
                bounds[rows] = np.maximum(bounds[rows], joined + other[-1][self.size - count])
            before = before.joined(part, self.size)
        # Sums of floating point numbers may be off by a little.
        largest = float(np.abs(self.singles.score).max() + price * max(abs(self.cap), np.abs(self.singles.salary).max()))
        spent = price * self.cap + self.size * largest * 1e-14
        everyone, positions = self.singles, self.positions

        def leave(rows: np.ndarray) -> None:
            self.singles, self.positions = everyone.take(rows), positions[rows]
            self.reach = Reach(price, needed - spent, [np.array(part.worth) for part in rest], other, opened)

        if np.count_nonzero(bounds >= needed - spent) > FEW_PLAYERS:
            # The best lineups of the most promising players raise what the others must reach. Players of
            # different salaries come first, as more sums can be reached with them.
            order = np.lexsort((-bounds, everyone.salary, positions))
            same = (np.diff(positions[order]) == 0) & (np.diff(everyone.salary[order]) == 0)
            run = np.flatnonzero(np.append(True, ~same))
            again = np.arange(len(order)) - np.repeat(run, np.diff(np.append(run, len(order))))
            leave(np.sort(order[np.lexsort((-bounds[order], again))[:FEW_PLAYERS]]))
            found = self._completed()
            if len(found.score) == self.k:
                needed = max(needed, int(found.score[-1]))
        leave(np.flatnonzero(bounds >= needed - spent))

    def _held(self, parts: Partial) -> list[np.ndarray]:
        """How many players of each marked set the partial lineups hold."""
        return [np.bitwise_count(parts.members & row).sum(axis=0, dtype=np.int64) for row in self.marked]

    def _key(self, count: np.ndarray, held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray | None]:
        """Equal for partial lineups that may be compared, which have as many players and
        overlaps; and which of them are allowed, or None for all.

        Overlaps that can't pass the limit whoever joins are alike, so they count as none."""
        key, allowed, room = count, None, self.size + 1
        for overlap in held:
            over = np.maximum(overlap - (self.limit - self.size + count), 0)
            fits = overlap <= self.limit
            allowed = fits if allowed is None else allowed & fits
            if len(key) and int(key.max()) >= 2 ** 20:
                key = np.unique(key, return_inverse=True)[1]
            key = key * room + np.minimum(over, self.size)
        return key, allowed

    def _frontier(self, parts: Partial) -> Partial:
        """The partial lineups worth completing; of few that can reach the best, all."""
        if self.reach and len(parts.score) <= MANY_ROWS:
            return parts
        key, allowed = self._key(parts.count, self._held(parts))
        if allowed is not None and not allowed.all():
            parts, key = parts.take(allowed), key[allowed]
        return parts.take(_undominated(parts, key, self.k))

    def _of_position(self, number: int) -> Partial:
        """The choices of one position's players that are worth completing."""
        least, most = self.rules[number]
        players = self.singles.take(self.positions == number)
        found = self._chosen(players, most, self.reach and self.reach.open[number])
        found = found.take(found.count >= least)
        if self.reach:
            found = found.take(self.reach.possible(found, self.reach.others[number][self.size - found.count]))
        return found

    def _chosen(self, players: Partial, most: int, rest: np.ndarray | None) -> Partial:
        """The frontier of all choices of up to most players, from those of each half."""
        size = len(players.salary)
        if size < 2 or sum(comb(size, count) for count in range(most + 1)) <= LISTED_CHOICES:
            none = Partial(*(np.zeros((*column.shape[:-1], 1), column.dtype) for column in players))
            places = _choices(size, most)
            return self._frontier(Partial(*(column[..., places].sum(axis=-2) for column in _together([players, none]))))
        halves = (self._chosen(players.take(part), most, rest) for part in (slice(size // 2), slice(size // 2, size)))
        return self._merged(*halves, 0, most, self.open_cap, rest)

    def _merged(self, left: Partial, right: Partial, least: int, most: int, cap: float,
                rest: np.ndarray | None = None) -> Partial:
        """The frontier of all pairs that fit the cap and have least to most players. With rest, the
        best worth of so many more players, pairs that can't reach the best lineups are left out."""
        step, found = max(1, PAIRS_AT_ONCE // max(1, len(right.salary))), []
        held = list(zip(self._held(left), self._held(right)))
        for start in range(0, max(1, len(left.salary)), step):
            part = left.take(slice(start, start + step))
            salary, count = part.salary[:, None] + right.salary, part.count[:, None] + right.count
            fits = (salary <= cap) & (count >= least) & (count <= most)
            at, joining = np.nonzero(fits)
            salary, count = salary[fits], count[fits]
            if rest is not None:
                worth = part.score[at] + right.score[joining] - self.reach.price * salary
                rows = np.flatnonzero(worth + rest[self.size - count] >= self.reach.needed)
                at, joining, salary, count = at[rows], joining[rows], salary[rows], count[rows]
            if len(at) > self.k:
                key, _ = self._key(count, [mine[start + at] + theirs[joining] for mine, theirs in held])
                rows = _best_at_each_salary(key, salary, part.score[at] + right.score[joining], self.k)
                at, joining = at[rows], joining[rows]
            found.append(self._frontier(part.joined(at, right, joining)))
        return found[0] if len(found) == 1 else self._frontier(_together(found))

    def _before_last(self) -> tuple[Partial, Partial]:
        """The partial lineups of all positions but the last, and the combinations of that."""
        none = Partial(np.zeros(1), np.zeros(1, np.int64), np.zeros(1, np.int64),
                       np.zeros((len(self.singles.members), 1), np.uint64))
        left = none
        for number in range(len(self.rules) - 1):
            done, rest = self.rules[:number + 1], self.rules[number + 1:]
            least = max(sum(low for low, _ in done), self.size - sum(high for _, high in rest))
            most = min(sum(high for _, high in done), self.size - sum(low for low, _ in rest))
            left = self._merged(left, self._of_position(number), least, most, self.open_cap,
                                self.reach and self.reach.rest[number])
        return left, self._of_position(len(self.rules) - 1)

    def _bounds(self, left: Partial, right: Partial) -> tuple[np.ndarray, np.ndarray]:
        """The highest score that each partial lineup can reach within the cap, and whether
        any combination fits."""
        bounds, possible = np.zeros(len(left.salary), np.int64), np.zeros(len(left.salary), bool)
        for count in np.unique(right.count):
            rows = np.flatnonzero(left.count == self.size - count)
            part = right.take(right.count == count)
            order = np.argsort(part.salary, kind="stable")
            # A little more than what is left, as sums may round differently; pairs are checked.
            fitting = np.searchsorted(part.salary[order], self.cap - left.salary[rows] + 1e-6, "right")
            rows, fitting = rows[fitting > 0], fitting[fitting > 0]
            bounds[rows] = left.score[rows] + np.maximum.accumulate(part.score[order])[fitting - 1]
            possible[rows] = True
        return bounds, possible

    def best(self) -> Partial:
        """The k best lineups, best first."""
        if not self.marked:
            self._narrow()
        found = self._completed()
        return found._replace(salary=found.salary * self.unit)

    def _completed(self) -> Partial:
        """The k best lineups of the players left."""
        left, right = self._before_last()
        bounds, possible = self._bounds(left, right)
        order = np.flatnonzero(possible)
        order = order[np.argsort(-bounds[order], kind="stable")]
        found, start, step = left.take(slice(0, 0)), 0, FIRST_COMPLETED
        most = max(1, PAIRS_AT_ONCE // max(1, len(right.salary)))
        overlaps = list(zip(self._held(left), self._held(right)))
        while start < len(order) and (len(found.score) < self.k or bounds[order[start]] >= found.score[-1]):
            rows = order[start:start + min(step, most)]
            fits = (left.salary[rows, None] + right.salary <= self.cap) & (
                left.count[rows, None] + right.count == self.size)
            for mine, theirs in overlaps:
                fits &= mine[rows, None] + theirs <= self.limit
            if len(found.score) == self.k:
                fits &= left.score[rows, None] + right.score >= found.score[-1]
            at, joining = np.nonzero(fits)
            found = _together([found, left.joined(rows[at], right, joining)])
            found = found.take(_best_first(found)[:self.k])
            start, step = start + len(rows), step * 2
        return found

    def frontier(self) -> Partial:
        """Every lineup that no other one of at most its salary beats."""
        found = self._merged(*self._before_last(), self.size, self.size, self.cap)
        return found._replace(salary=found.salary * self.unit)

    def ids(self, lineups: Partial) -> np.ndarray:
        """The numbers of each lineup's players, one row for each lineup."""
        place = np.arange(len(self.players))
        held = lineups.members[place // 64] >> (63 - place % 64).astype(np.uint64)[:, None] & np.uint64(1)
        return self.players[np.nonzero(held.T)[1]].reshape(-1, self.size)
