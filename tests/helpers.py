import datetime
import decimal
import math


def _plain(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def rows_of(rows) -> list:
    """Rows as plain tuples in a stable order (floats ordered by 6 significant digits)."""
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=_sort_key)


def same_rows(got, expected, rel: float = 1e-9) -> bool:
    """Equal bags of rows, with floats equal to a relative tolerance (summation order differs)."""
    a, b = rows_of(got), rows_of(expected)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True
