"""Array expressions for series that live inside one document row.

A landed document (a rate page, a workbook) is one series. Keeping its rows in
an array column until the end lets the "next date in the series" be computed
with a sort inside the row instead of a window, which would shuffle every row
of every document by document id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_next_date(recs: Column, date_field: str = "date_from", pos_field: str = "pos",
                   out_field: str = "date_to") -> Column:
    """Add ``out_field``: the next ``date_field`` in (date, source position) order.

    ``recs`` is an array of structs whose first two fields are ``date_field`` and
    ``pos_field`` (struct ordering then sorts by date, then by position). Rows
    with a NULL date get a NULL ``out_field`` and do not take part in the order;
    ties give zero-length intervals and the last dated row gets NULL. The
    result holds the dated rows in order followed by the undated ones.
    """
    dated = F.array_sort(F.filter(recs, lambda r: r[date_field].isNotNull()))
    follow = F.slice(
        F.concat(dated[date_field], F.array(F.lit(None).cast("date"))), 2, F.size(dated)
    )
    with_to = F.zip_with(dated, follow, lambda r, d: r.withField(out_field, d))
    undated = F.transform(
        F.filter(recs, lambda r: r[date_field].isNull()),
        lambda r: r.withField(out_field, F.lit(None).cast("date")),
    )
    return F.concat(with_to, undated)
