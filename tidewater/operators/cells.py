"""Wide-column tables held as one row per cell version.

Cells are ``row_key, family, qualifier, version, value``, all byte strings except the
version. Spark compares binary values in unsigned byte order, which is the order in which
a wide-column store returns cells, so sorting and ``max`` behave as the store does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import be_int64, utf8_text
from tidewater.operators.keyed import merge

CELL_KEYS = ["row_key", "family", "qualifier", "version"]
COLUMN_KEYS = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEYS + ["value"]

COUNTER = bytearray(b"counter")


def is_counter(qualifier: Column | str = "qualifier") -> Column:
    """True for cells whose qualifier is exactly the bytes ``counter``, in any family."""
    col = F.col(qualifier) if isinstance(qualifier, str) else qualifier
    return col == F.lit(COUNTER)


def cell_text(qualifier: Column | str = "qualifier", value: Column | str = "value") -> Column:
    """Text of one cell: ``(counter,<int64>)`` for counters, else the value as UTF-8.

    Invalid UTF-8 becomes U+FFFD per maximal subpart. A counter that is not exactly eight
    bytes gives null.
    """
    val = F.col(value) if isinstance(value, str) else value
    number = be_int64(val)
    return F.when(
        is_counter(qualifier),
        F.concat(F.lit("(counter,"), number.cast("string"), F.lit(")")),
    ).otherwise(utf8_text(val))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Every stored cell version with its text."""
    return cells.select(*CELL_KEYS, cell_text().alias("text"))


def latest_cells(cells: DataFrame, row_keys: DataFrame | None = None) -> DataFrame:
    """The newest version of every ``(row_key, family, qualifier)``.

    With ``row_keys``, only those rows are read: a left-semi join filters the cells before
    the aggregate, so the cost follows the requested rows rather than the table. The join
    can become a broadcast when adaptive execution measures the key side as small, and
    skew splitting handles a very wide row on the sort-merge path.
    """
    if row_keys is not None:
        cells = cells.join(row_keys.select("row_key").distinct(), "row_key", "left_semi")
    newest = F.max(F.struct("version", "value"))
    return cells.groupBy(*COLUMN_KEYS).agg(newest.alias("_n")).select(
        *COLUMN_KEYS, F.col("_n.version").alias("version"), F.col("_n.value").alias("value")
    )


def relational(cells: DataFrame, columns: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """One row per row key with its newest cells as typed columns.

    ``columns`` maps a column's name to the family and qualifier of its cell and to ``text`` (UTF-8) or
    ``integer`` (eight bytes, big-endian; null for any other length). Missing cells give null, other cells
    are ignored. One aggregate that combines within tasks; only the newest version of a mapped cell
    leaves a task.
    """

    def newest(family: str, qualifier: str) -> Column:
        own = (F.col("family") == F.lit(bytearray(family.encode()))) & (F.col("qualifier") == F.lit(bytearray(qualifier.encode())))
        return F.max(F.when(own, F.struct("version", "value")))["value"]

    read = {"text": utf8_text, "integer": be_int64}
    wide = cells.groupBy("row_key").agg(*[newest(family, qualifier).alias(name) for name, (family, qualifier, _) in columns.items()])
    return wide.select("row_key", *[read[kind](F.col(f"`{name}`")).alias(name) for name, (_, _, kind) in columns.items()])


def render_rows(latest: DataFrame) -> DataFrame:
    """One string per row: its latest cells' texts joined without a separator, in family
    then qualifier byte order, plus a status (``ok`` or ``bad_counter``).

    The string is built from one row's cells, which is the size of the output value
    itself; the sort is over that row's cells only.
    """
    bad = is_counter() & (F.octet_length("value") != 8)
    parts = latest.select(
        "row_key",
        F.struct("family", "qualifier", cell_text().alias("text")).alias("cell"),
        bad.alias("bad"),
    )
    grouped = parts.groupBy("row_key").agg(
        F.array_sort(F.collect_list("cell")).alias("cells"),
        F.max(F.col("bad").cast("int")).alias("bad"),
    )
    return grouped.select(
        "row_key",
        F.when(F.col("bad") == 0, F.array_join(F.col("cells.text"), "")).alias("rendered"),
        F.when(F.col("bad") == 0, F.lit("ok")).otherwise(F.lit("bad_counter")).alias("status"),
    )


def bulk_get_render(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """One rendered row per request (repeated keys repeat); ``missing`` when the row has
    no cells, with ``rendered`` null unless the status is ``ok``."""
    rendered = render_rows(latest_cells(cells, requests))
    return requests.select("request_id", "row_key").join(rendered, "row_key", "left").select(
        "request_id",
        "row_key",
        "rendered",
        F.coalesce(F.col("status"), F.lit("missing")).alias("status"),
    )


def mutation_cells(mutations: DataFrame) -> DataFrame:
    """The cells written by row mutations ``row_key, version, cells``, one row per cell."""
    return mutations.select("row_key", "version", F.inline("cells")).select(*CELL_COLUMNS)


def message_cells(log: DataFrame, family: str = "f") -> DataFrame:
    """Messages as cells: the key is the row, the topic the qualifier and the timestamp, in whole
    milliseconds rounded down, the version. Messages without key or value write nothing."""
    return log.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        F.col("key").alias("row_key"), F.lit(bytearray(family.encode())).alias("family"), F.encode("topic", "UTF-8").alias("qualifier"),
        F.floor(F.unix_micros("timestamp") / F.lit(1000)).alias("version"), "value",
    )


def raised_counters(cells: DataFrame, counts: DataFrame, family: str = "f") -> DataFrame:
    """The newest counter of each row after adding ``counts`` (``row_key, n, at``): ``row_key, counter, version, n``.

    A row without a counter starts at 0. A counter that isn't exactly eight bytes can't be raised and is
    null. ``version`` is that of the raised cell: ``at``, or one past the old cell if that is newer.
    """
    own = cells.where((F.col("family") == F.lit(bytearray(family.encode()))) & is_counter())
    held = own.groupBy("row_key").agg(F.max(F.struct("version", "value")).alias("_held"))
    both = held.join(counts, "row_key", "full")
    old = F.when(F.col("_held").isNull(), F.lit(0).cast("bigint")).otherwise(be_int64(F.col("_held.value")))
    after = F.coalesce(F.try_add(F.col("_held.version"), F.lit(1)), F.col("_held.version"))
    return both.select("row_key", F.try_add(old, F.coalesce("n", F.lit(0))).alias("counter"), F.greatest("at", after).alias("version"), "n")


def counter_cells(raised: DataFrame, family: str = "f") -> DataFrame:
    """The cells to put for the counters that :func:`raised_counters` has changed, each as eight bytes."""
    value = F.unhex(F.lpad(F.hex("counter"), 16, "0"))
    return raised.where("n IS NOT NULL AND counter IS NOT NULL").select(
        "row_key", F.lit(bytearray(family.encode())).alias("family"), F.lit(COUNTER).alias("qualifier"), "version", value.alias("value")
    )


def put_cells(store: DataFrame, new_cells: DataFrame) -> DataFrame:
    """``store`` plus ``new_cells``; of cells sharing all four keys the greatest value
    (unsigned byte order) is kept. Applying the same cells again changes nothing. ``store`` holds
    each cell once; a few new cells are merged in without shuffling it."""
    return merge(store, greatest_cells(new_cells), CELL_KEYS, F.greatest)


def greatest_cells(cells: DataFrame) -> DataFrame:
    """One cell per four keys, with the greatest of its values."""
    return cells.groupBy(*CELL_KEYS).agg(F.max("value").alias("value"))


def bulk_put(store: DataFrame, mutations: DataFrame) -> DataFrame:
    """``store`` after applying multi-cell row mutations; cells not named are unchanged."""
    return put_cells(store, mutation_cells(mutations))


def trim_versions(cells: DataFrame, k: int = 3) -> DataFrame:
    """Keep the ``k`` newest versions of every cell.

    A ranking filter on ``row_number`` plans as a window group limit, which discards older
    versions in each task before the shuffle.
    """
    newest_first = Window.partitionBy(*COLUMN_KEYS).orderBy(F.col("version").desc())
    return (
        cells.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= k)
        .select(*CELL_COLUMNS)
    )


def row_widths(cells: DataFrame) -> DataFrame:
    """Per row: stored cell versions, distinct columns, distinct families and value bytes,
    to find rows that grow too wide for one region or one task."""
    return cells.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("family", "qualifier").alias("columns"),
        F.count_distinct("family").alias("families"),
        F.sum(F.octet_length("value")).alias("value_bytes"),
    )
