"""Rows of a DataFrame in a form that tests can compare."""


def rows(df, *columns) -> list[tuple]:
    """Rows of `df` (optionally projected) as sorted tuples."""
    if columns:
        df = df.select(*columns)
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(
        (v is None, str(type(v)), v if v is not None else 0) for v in t))
