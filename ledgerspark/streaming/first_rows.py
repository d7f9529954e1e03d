"""The first row of every delivery as keyed state of a stream."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Times are microseconds, so that no time zone takes part in comparing them.
FIRST = T.StructType([
    T.StructField("fetched", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("fleet", T.StringType()),
    T.StructField("hour", T.LongType()),
])
DELIVERY = T.StructType([T.StructField("delivery", T.StringType())])
CHANGES = T.StructType([
    T.StructField("fleet", T.StringType()),
    T.StructField("hour", T.LongType()),
    T.StructField("change", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def place(row: tuple) -> list[tuple]:
    """What rows of a delivery are ordered by; null comes first."""
    return [(value is not None, value) for value in row]


class FirstRow(StatefulProcessor):
    """Counts a delivery in the fleet and hour of its first row, as changes of counts.

    A delivery that is new adds one. When a row arrives that comes before the one
    counted so far, the count moves: one less there, one more here. Only what the
    micro-batch brings is looked at. Rows with a ``reason`` were rejected; they have
    keys of their own and are passed on."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", FIRST)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if key[0] is None:
            for r in rows:
                yield Row(fleet=None, hour=None, change=0, request_id=r.request_id, row_number=r.row_number, reason=r.reason)
            return
        new = min(((r.fetched, r.page, r.row_number, r.fleet, r.hour) for r in rows), key=place)
        old = self.first.get()
        if old is None or place(new) < place(old):
            self.first.update(new)
            for row, change in ((old, -1), (new, 1)):
                if row:
                    yield Row(fleet=row[3], hour=row[4], change=change, request_id=None, row_number=None, reason=None)

    def close(self) -> None:
        pass


class Entry:
    """What a map state holds for one delivery, as a state of its own."""

    def __init__(self, states, delivery: str):
        self.states, self.key = states, (delivery,)

    def get(self) -> tuple | None:
        return self.states.getValue(self.key) if self.states.containsKey(self.key) else None

    def update(self, value: tuple) -> None:
        self.states.updateValue(self.key, value)


class FirstRows(StatefulProcessor):
    """:class:`FirstRow` for groups of deliveries.

    What a key of a stream costs by itself is far more than what a delivery needs, so
    many deliveries share a key. Each still has a state of its own, and only those that
    the micro-batch brings are read. Input rows have ``delivery``, null for rejects."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.states = handle.getMapState("first", DELIVERY, FIRST)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        counter, first = FirstRow(), {}
        for row in rows:
            if row.delivery is None:
                yield from counter.handleInputRows((None,), iter([row]), timerValues)
                continue
            at = place((row.fetched, row.page, row.row_number, row.fleet, row.hour))
            if row.delivery not in first or at < first[row.delivery][0]:
                first[row.delivery] = at, row
        for delivery, (_, row) in first.items():
            counter.first = Entry(self.states, delivery)
            yield from counter.handleInputRows((delivery,), iter([row]), timerValues)

    def close(self) -> None:
        pass
