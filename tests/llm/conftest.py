import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Invented words; no text here is real.
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("ta", "so", "vi") for c in ("n", "r", "s", "")]


def frame(spark, texts, start=0):
    rows = [(start + i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: random ones, exact and near copies, shared passages, null, empty, blank, and one very long."""
    r = random.Random(7)
    say = lambda n: [r.choice(WORDS) for _ in range(n)]
    out = [" ".join(say(r.randint(1, 120))) for _ in range(30)]
    long = say(90)
    near = long.copy()
    near[40] = "changed"
    passage = " ".join(say(35))
    out += [" ".join(long), " ".join(long), " ".join(near), None, "", " \n\t ", "a", passage,
            " ".join(say(20)) + " " + passage + "\n" + " ".join(say(15)), passage.replace(" ", "  ") + " end", "na " * 60, " ".join(say(30000))]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    return frame(spark, texts).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
