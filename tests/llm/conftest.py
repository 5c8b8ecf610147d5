import random

import pytest

#: Made-up words; some share beginnings.
WORDS = "tha the thesh onder ondly erst ereaing élan élue über stolen bright quiet river stone garden winter signal".split()


@pytest.fixture(scope="session")
def texts():
    """Texts made up for these tests: copies, near copies, shared lines, odd white space, empty, null and long."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(WORDS) * (rng.random() < 0.6) for _ in range(n))
    base = prose(120)
    passage = prose(90)
    out = {i: prose(rng.randint(1, 150)) for i in range(1, 25)}
    out |= {30: base, 31: base, 32: base.replace(" ", "  ").upper(), 33: base + " tail end", 34: " ".join(base.split()[6:])}
    out |= {40 + i: prose(20) + "\n" + passage + "\n" + prose(30) for i in range(4)}
    out |= {50 + i: f"{prose(12)}\n  Shared FOOTER line \n{prose(8)}\n\n" for i in range(12)}
    out |= {70: None, 71: "", 72: " \t\n", 73: "one", 74: "ONE", 75: "a" * 3000, 76: prose(20_000), 77: "x\x00y \x85 é　z's it'll 12ab"}
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with a further column, whose name operators use inside."""
    return spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id bigint, text string, id bigint").repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")
