"""Equal-count tiles of several measures at once, from exact cut points found by counting.

Sorting every row for each measure is more than tiles need: they follow from
the few rows that end a tile. Each pass over the table counts rows in narrow
value ranges around the cut points still sought, for all measures together,
until few rows remain in a range. Only counts and those few rows leave the
tasks, and no row is shuffled. Where one value holds many rows, the search
goes on within it by key.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from decimal import Context, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartwheel.operators.ranking import materialize

#: Ranges into which a pass divides the rows around a cut point.
RANGES = 1000
#: So few rows around a cut point are compared one by one.
FEW_ROWS = 2000

_EXACT = Context(prec=80)
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


class _Axis:
    """A column as exact decimals, which the driver counts in units of their last digit."""

    def __init__(self, df: DataFrame, name: str):
        kind = df.schema[name].dataType
        digits, self.scale = (kind.precision, kind.scale) if isinstance(kind, DecimalType) else (_INTEGER_DIGITS[kind.simpleString()], 0)
        self.kind = DecimalType(min(38, digits + 1), self.scale)
        self.column = F.col(name).cast(self.kind)
        self.low = self.high = 0

    def set_bounds(self, low: Decimal | None, high: Decimal | None) -> None:
        """Nulls stand just before the smallest value."""
        if low is not None:
            self.low, self.high = self.units(low) - 1, self.units(high)
        self.column = F.coalesce(self.column, self.literal(self.low))

    def units(self, value: Decimal) -> int:
        return int(_EXACT.scaleb(value, self.scale))

    def literal(self, units: int) -> Column:
        return F.lit(format(_EXACT.scaleb(Decimal(units), -self.scale), "f")).cast(self.kind)


@dataclass(frozen=True)
class _Span:
    """The rows of a measure from ``low`` to ``high``, or those of one ``value`` with such keys."""

    measure: str
    low: int
    high: int
    rows: int
    value: int | None = None

    @property
    def width(self) -> int:
        return -(-(self.high - self.low + 1) // RANGES)


class _Search:
    """Finds the rows at given places of each measure's order."""

    def __init__(self, df: DataFrame, key: str, measures: list[str]):
        self.df, self.key = df, _Axis(df, key)
        self.axes = {m: _Axis(df, m) for m in measures}
        every = [*self.axes.values(), self.key]
        self.total, *bounds = df.agg(F.count(F.lit(1)), *[f(a.column) for a in every for f in (F.min, F.max)]).first()
        for axis, low, high in zip(every, bounds[::2], bounds[1::2]):
            axis.set_bounds(low, high)

    def _among(self, span: _Span) -> tuple[_Axis, Column]:
        """The axis that divides the span, and whether a row belongs to the span."""
        own = self.axes[span.measure]
        axis = own if span.value is None else self.key
        inside = axis.column.between(axis.literal(span.low), axis.literal(span.high))
        return axis, inside if span.value is None else inside & (own.column == own.literal(span.value))

    def _tagged(self, spans: list[_Span], values) -> DataFrame:
        """(span, ...): for each row and span that it belongs to, the columns that ``values`` makes."""
        held = []
        for i, span in enumerate(spans):
            axis, inside = self._among(span)
            held.append(F.when(inside, F.struct(F.lit(i).alias("span"), *values(span, axis))))
        return self.df.select(F.explode(F.array_compact(F.array(*held))).alias("at")).select("at.*")

    def _narrowed(self, spans: list[_Span]) -> dict[_Span, list[_Span]]:
        """Each span's filled parts in order."""

        def part(span: _Span, axis: _Axis) -> list[Column]:
            return [F.call_function("div", axis.column - axis.literal(span.low), axis.literal(span.width)).alias("part")]

        found = defaultdict(list)
        for i, number, rows in sorted(self._tagged(spans, part).groupBy("span", "part").count().collect()):
            span = spans[i]
            low = span.low + number * span.width
            high = min(span.high, low + span.width - 1)
            if span.value is None and low == high:
                found[span].append(_Span(span.measure, self.key.low, self.key.high, rows, low))
            else:
                found[span].append(_Span(span.measure, low, high, rows, span.value))
        return found

    def rows_at(self, places: list[int], few_rows: int) -> dict[str, list[tuple[int, int]]]:
        """For each measure the value and key, in units, of the rows at ``places`` (from 1)."""
        sought = {(m, p): (_Span(m, a.low, a.high, self.total), p) for m, a in self.axes.items() for p in places}
        while wide := list({s: None for s, _ in sought.values() if s.rows > few_rows}):
            parts = self._narrowed(wide)
            for cut, (span, place) in sought.items():
                if span.rows > few_rows:
                    for span in parts[span]:
                        if place <= span.rows:
                            break
                        place -= span.rows
                    sought[cut] = span, place
        spans = list({s: None for s, _ in sought.values()})

        def whole(span: _Span, axis: _Axis) -> list[Column]:
            return [self.axes[span.measure].column.cast("string").alias("value"), self.key.column.alias("key")]

        near = defaultdict(list)
        for i, value, key in self._tagged(spans, whole).collect():
            near[spans[i]].append((self.axes[spans[i].measure].units(Decimal(value)), self.key.units(key)))
        near = {span: sorted(rows) for span, rows in near.items()}
        found = defaultdict(list)
        for (measure, _), (span, place) in sought.items():
            found[measure].append(near[span][place - 1])
        return found


def equal_count_tiles(df: DataFrame, key: str, measures: dict[str, str], tiles: int, few_rows: int = FEW_ROWS) -> DataFrame:
    """Add a tile (1 to ``tiles``) for each of ``measures``, given as {measure: name of the new column}.

    The tile is that of SQL's ``NTILE(tiles) OVER (ORDER BY measure, key)``
    with nulls first. Measures are integers or decimals; ``key`` is a unique
    integer without nulls. ``df`` is stored once and read again in each pass.
    """
    df = materialize(df)
    search = _Search(df, key, list(measures))
    # The first (total mod tiles) tiles hold one row more than the others.
    ends = [t * (search.total // tiles) + min(t, search.total % tiles) for t in range(1, tiles)]
    cuts = search.rows_at(sorted(set(ends)), few_rows) if search.total else {}
    added = {}
    for measure, name in measures.items():
        axis, keys = search.axes[measure], search.key
        tile = F.lit(1)
        for value, row in cuts.get(measure, []):
            at = axis.literal(value)
            later = (axis.column > at) | ((axis.column == at) & (keys.column > keys.literal(row)))
            tile = tile + later.cast("int")
        added[name] = tile
    return df.withColumns(added)
