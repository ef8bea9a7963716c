"""Compare the rows of DataFrames."""


def rows(df, *cols):
    """Collect a DataFrame as sorted tuples of the given columns."""
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
