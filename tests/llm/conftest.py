import os
from pathlib import Path

import pytest

# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, part long"


@pytest.fixture
def documents(spark):
    """Rows (doc_id, text, lang, source) as a table that also has columns named like some that operators add."""
    def make(rows):
        return spark.createDataFrame([(i, t, lang, source, None, -1, -2) for i, t, lang, source in rows], COLUMNS)

    return make


#: Made-up texts: nulls, empty and blank ones, repeats, a null id and source, and a long text.
ODD = [
    (1, "the cat sat on the mat and it was good", "en", "a"),
    (2, "the cat sat on the mat and it was good", "en", "a"),
    (3, None, None, None),
    (4, "", "en", "b"),
    (5, " \n\t ", "en", "b"),
    (6, "one two", "de", None),
    (6, "one two", "de", None),
    (None, "the cat sat on the mat and it was good", "en", "c"),
    (7, "x " * 30_000, "fr", "c"),
    (8, "ünï¢ode … 日本語 text", None, "ä"),
]
