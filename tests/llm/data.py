"""Made-up texts for the tests, with the odd rows that real tables hold."""

import random


def words(n: int, seed: int, vocabulary: int = 4000) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def documents() -> list[tuple]:
    """Copies, near copies, repeated rows, null and empty texts, a long text and texts of few words."""
    base = words(120, 1)
    rows = [(i, " ".join(words(60 + i, 100 + i)), "host1") for i in range(20)]
    rows += [(30, " ".join(base), "host1"), (31, " ".join(base).upper().replace("W", "w"), "host2"), (32, "\n".join(base), None)]
    for k in range(6):
        near = list(base)
        near[10 * k + 5] = f"edited{k}"
        rows.append((40 + k, " ".join(near), "host2"))
    rows += [(50, None, "host1"), (51, "", "host1"), (52, " \t\n", "host1"), (53, "one", "host1"), (54, "one", None), (55, "é漢 two\nthree", "host3")]
    rows += [(56, " ".join(words(30000, 5)), "host1"), (0, " ".join(words(60, 100)), "host1"), (None, "no id at all here", "host1")]
    return rows
