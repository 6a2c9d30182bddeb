"""Streaming jobs over small landed files made up for the test."""

import os

from riskframe.spec import CREDIT
from riskframe.streaming import landing as S


def _file(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    lines = ["\t".join(CREDIT.raw_columns), *("\t".join(r.get(c, "") for c in CREDIT.raw_columns) for r in rows)]
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_aging_totals_go_on_after_a_restart_with_one_piece_of_state(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / n) for n in ("landing", "totals", "checkpoint"))
    row = lambda days, balance: {CREDIT.key_col: "1", CREDIT.days_col: days, CREDIT.balance_col: balance}
    for name, rows in {"a.tsv": [row("0", "10"), row("999", "5")], "b.tsv": [row("0", "7"), row("", "")]}.items():
        _file(landing, name, rows)
        S.start_aging_totals(spark, landing, CREDIT.raw_columns, output, checkpoint).awaitTermination()
    found = {r[CREDIT.bucket_col]: (r.registros, r.saldo_total, r.mora_total) for r in spark.read.parquet(output).collect()}
    first = CREDIT.bucket_edges[0][1]
    assert found == {first: (2, 17.0, None), CREDIT.bucket_special: (1, 5.0, None), CREDIT.bucket_overflow: (1, None, None)}
    assert [n for n in os.listdir(os.path.join(checkpoint, "state", "0")) if n.isdigit()] == ["0"]


def test_quality_counts_take_files_that_landed_together_at_once(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / n) for n in ("landing", "counts", "checkpoint"))
    found = []
    for wave, files in enumerate((5, 1)):
        for i in range(files):
            _file(landing, f"{wave}-{i}.tsv", [{CREDIT.key_col: "1", CREDIT.days_col: "999"}, {CREDIT.key_col: "2", CREDIT.balance_col: "-1"}])
        S.start_quality_counts(spark, landing, CREDIT.raw_columns, output, checkpoint).awaitTermination()
        row = spark.read.parquet(output).first()
        found.append((row.total_rows, row.numero_dias_mora_999, row.saldo_negativo))
    assert found == [(10, 5, 5), (12, 6, 6)]
    assert sorted(n for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit()) == ["0", "1"]
