"""Pages of a table by watermark, found in two passes over its distinct watermarks.

Where a page ends depends on where the one before it ended, which looks sequential. But a range of
watermarks needs to know only how many rows the page that comes in already has, and that is less
than a page. So each range works out for every such number how many rows the page that goes out
has. The ranges' answers are chained, and then each range numbers its own pages.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators import page_tasks
from tidelog.operators.ordered import CHUNK, range_chunks

cloudpickle.register_pickle_by_value(page_tasks)


def page_numbers(watermarks: DataFrame, page_size: int, first_page: int = 1, num_chunks: int | None = None) -> DataFrame:
    """(at, page) for each distinct value of the column ``at``.

    A page ends with the value of its ``page_size``-th row and takes every row with that value.
    The driver sees ``page_size`` numbers for each range, never the watermarks.
    """
    counts = range_chunks(watermarks.groupBy("at").agg(F.count("*").alias("n")), ["at"], num_chunks)
    passages, pages = page_tasks.passages, page_tasks.pages

    def answer(values: pd.DataFrame) -> pd.DataFrame:
        rows, ended = passages(values.sort_values("at")["n"].to_numpy(), page_size)
        return pd.DataFrame({"chunk": values[CHUNK].iloc[:1], "rows": [rows], "ended": [ended]})

    ways = counts.groupBy(CHUNK).applyInPandas(answer, "chunk int, rows array<long>, ended array<long>")
    entries, rows, page = [], 0, first_page
    for way in ways.orderBy("chunk").collect():
        entries.append((way.chunk, rows, page))
        rows, page = way.rows[rows], page + way.ended[rows]

    def number(values: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("at")
        own = pages(values["n"].to_numpy(), page_size, int(values["rows"].iloc[0]), int(values["page"].iloc[0]))
        return pd.DataFrame({"at": values["at"], "page": own})

    known = watermarks.sparkSession.createDataFrame(entries, f"{CHUNK} int, rows long, page long")
    return counts.join(F.broadcast(known), CHUNK).groupBy(CHUNK).applyInPandas(number, "at long, page int")
