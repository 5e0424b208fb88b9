"""Small building blocks that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.sources.tables import ensure_checkpoint_dir, new_workspace

#: Words are runs of characters other than these six ASCII spaces.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """``combine`` over the first value, the first two, and so on, as an array as long as ``values``.

    Appending to an array copies it, so results are gathered in blocks, and in turn over the blocks' last results.
    """

    def gathered(part: Column) -> Column:
        def more(done: Column, value: Column) -> Column:
            return F.concat(done, F.array(combine(F.coalesce(F.get(done, F.size(done) - 1), start), value)))

        return F.aggregate(part, F.slice(F.array(start), 1, 0), more)

    def joined(blocks: Column) -> Column:
        before = gathered(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return let(
            before,
            lambda done: F.flatten(
                F.transform(blocks, lambda b, i: let(F.coalesce(F.get(done, i - 1), start), lambda first: F.transform(b, lambda v: combine(first, v))))
            ),
        )

    def blocks(all_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_values), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda at: gathered(F.slice(all_values, at, block)))

    return let(values, lambda v: let(blocks(v), joined))


def excerpts(text: Column, block: int = 512) -> Callable[[Column, Column], Column]:
    """A function that gives the code points of ``text`` from a start to an end, in time that the place doesn't affect.

    ``text`` is the array made by :func:`text_blocks`. A plain substring counts from the start of the text each time.
    """

    def excerpt(start: Column, end: Column) -> Column:
        first = F.floor(start / block).cast("int")
        count = F.floor(end / block).cast("int") - first + 1
        return F.substring(F.array_join(F.slice(text, first + 1, count), ""), start - first * block + 1, end - start)

    return excerpt


def text_blocks(text: Column, block: int = 512) -> Column:
    """``text`` in pieces of ``block`` code points."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def values_of(column: pa.Array, size: int = 256) -> Iterator:
    """The values of an Arrow column as Python objects, ``size`` at a time.

    A batch of long texts takes tens of megabytes. Made into objects at once, it would take twice that in every worker.
    """
    for at in range(0, len(column), size):
        yield from column.slice(at, size).to_pylist()


def frozen(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder; for narrow tables that are read again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet under the shared checkpoint folder; for rows with texts."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The named columns (default: all) as one struct, so that new columns cannot clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in (columns or docs.columns)])
