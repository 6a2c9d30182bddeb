"""Delimited text with quotes and line feeds in fields. All file contents are made up for the tests."""

import os
import random
import tempfile

import pytest

from riskframe.sources import landing as L
from riskframe.sources import quoting
from riskframe.sources.delimited import read_delimited

COLUMNS = ["a", "b", "c"]


def _values(text):
    """The data lines of a text, character by character, as the rules state them."""
    rows, row, field, at, quoted = [], [], "", 0, False
    while at < len(text):
        ch = text[at]
        if quoted:
            if text[at:at + 2] == '""':
                field, at = field + '"', at + 1
            elif ch == '"':
                quoted = False
            else:
                field += ch
        elif ch == '"' and (at == 0 or text[at - 1] in "\t\n") and not field:
            quoted = True
        elif ch == "\t":
            row, field = [*row, field], ""
        elif ch == "\n":
            rows.append([*row, field.removesuffix("\r")])
            row, field = [], ""
        else:
            field += ch
        at += 1
    return rows + [[*row, field]] if row or field or quoted else rows


def _random_text(r, lines):
    plain = ["", "x", "two words", ' 5" pipe', "a\rb", "ñ", "end\r"]
    quoted = ['"q"', '"tab\there"', '"line\nfeed"', '"say ""hi"""', '""', '"\r\n\n"', '"odd"tail', '"""\n"""', '"many\n\n\nfeeds"']
    return "".join("\t".join(r.choice(plain if r.random() < 0.8 else quoted) for _ in range(r.choice([3, 3, 3, 3, 2, 4, 1]))) + r.choice(["\n", "\r\n"])
                   for _ in range(lines))


def test_data_lines_follow_the_quoting_rules():
    for seed in range(300):
        text = _random_text(random.Random(seed), 6)
        got = [quoting.fields(record) for _, record, _ in quoting.data_lines(text.removesuffix("\n").split("\n"))]
        assert got == _values(text)


@pytest.fixture()
def sliced(spark):
    """A session that cuts files into slices of a few lines."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[1], "1")
    yield lambda size: spark.conf.set(names[0], str(size))
    for name, value in before.items():
        spark.conf.set(name, value)


def _both(spark, texts):
    """The same files read in slices and each by one task."""
    folder = tempfile.mkdtemp(prefix="riskframe-delimited-")
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    rows = sorted((os.path.basename(r.path), *r[1:]) for r in read_delimited(spark, folder, COLUMNS).fillna("").collect())
    open(os.path.join(folder, "empty.tsv"), "w").close()
    files = spark.createDataFrame([(n, t.encode()) for n, t in texts.items()], "path string, content binary")
    return rows, sorted(tuple(r) for r in L.parse_files(files, COLUMNS).fillna("").collect())


@pytest.mark.parametrize("size", [40, 300, 100_000])
def test_slices_give_the_rows_of_a_single_reader(spark, sliced, size):
    sliced(size)
    r = random.Random(size)
    header = "\t".join(COLUMNS)
    texts = {f"{i}.tsv": "\ufeff" * (i == 1) + header + "\r\n" + _random_text(r, 60) for i in range(3)}
    texts |= {"other.tsv": "a\tc\tb\n1\t2\t3\n", "short.tsv": header + "\n1\t2\t3\n\n", "long.tsv": header + '\n1\t"' + "fed\n" * 200 + '"\t3\n4\t5\t6\n'}
    rows, expected = _both(spark, texts)
    assert rows == expected
    assert [x for x in rows if x[0] == "other.tsv"] == [("other.tsv", 1, L.HEADER, "", "", "")]
    assert ("short.tsv", 3, L.SHORT, "", "", "") in rows


@pytest.mark.parametrize("size", [40, 100_000])
def test_a_quote_that_never_closes_is_reported(spark, sliced, size):
    sliced(size)
    text = "\t".join(COLUMNS) + '\n1\t"x\ny"\t3\n4\t"open\t6\n' + "7\t8\t9\n" * 50
    rows, expected = _both(spark, {"a.tsv": text})
    assert rows == [("a.tsv", 2, "", "1", "x\ny", "3"), ("a.tsv", 4, L.OPEN, "4", "", "")]
    assert expected[0] == rows[0] and expected[1][:4] == rows[1][:4] and expected[1][4].startswith("open\t6\n7")
