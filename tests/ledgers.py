"""Small hand-built ledgers."""

from ledgerlens import schemas
from ledgerlens.sources import conform


def raw_rows(spark, rows):
    """A raw ledger DataFrame from dicts; missing columns are NULL."""
    cols = [f.name for f in schemas.RAW_LEDGER.fields]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    df = spark.createDataFrame(data, schemas.RAW_LEDGER)
    return conform(df, schemas.RAW_LEDGER)
