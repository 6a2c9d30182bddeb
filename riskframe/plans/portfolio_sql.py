"""Reference SQL (DuckDB dialect) for the portfolio jobs, over a view named ``portfolio_snapshot``.

Each constant states, independently of the Spark code, what one job returns;
the tests run both and compare.  ``TRUSTED_SQL`` is the shared cleaning step.
"""

from __future__ import annotations

from riskframe.spec import CREDIT

_S = CREDIT


def _int(c: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract(trim({c}, ' '), '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER)")


def _amount(c: str) -> str:
    t = f"replace(trim({c}, ' '), ',', '')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _date(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"COALESCE("
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)")


def _typed(c: str) -> str:
    if c in _S.integer_columns:
        return f"{_int(c)} AS {c}"
    if c in _S.amount_columns:
        return f"{_amount(c)} AS {c}"
    if c in _S.date_columns:
        return f"{_date(c)} AS {c}"
    return f"trim({c}, ' ') AS {c}"


def _months(d: str) -> str:
    """Months from ``d`` to the 2026-04-30 cut-off, whole when ``d`` is a month end."""
    return (f"(12 * (2026 - year({d})) + (4 - month({d})) + "
            f"CASE WHEN {d} = last_day({d}) THEN 0 ELSE (30 - day({d})) / 31.0 END)")


TYPED_SQL = "SELECT " + ", ".join(_typed(c) for c in _S.raw_columns) + " FROM portfolio_snapshot"

TRUSTED_SQL = f"""
WITH typed AS ({TYPED_SQL}),
trusted AS (
  SELECT *,
    DATE '2026-04-30' AS fecha_corte,
    COALESCE(FechaDeCancelacion <= DATE '2026-04-30', false) AS credito_cerrado,
    CAST(floor({_months('FechaDeNacimiento')} / 12) AS BIGINT) AS edad_cliente,
    CAST(floor({_months('FechaDeOtorgamiento')}) AS BIGINT) AS antiguedad_credito_meses,
    CAST(floor(-{_months('FechaDeVencimiento')}) AS BIGINT) AS meses_hasta_vencimiento,
    CASE WHEN ValorLimite > 0 THEN ValorSaldoTotal / ValorLimite END AS ratio_utilizacion,
    CASE WHEN ValorSaldoTotal > 0 THEN ValorCuota / ValorSaldoTotal END AS ratio_cuota_saldo
  FROM typed),
active AS (SELECT * FROM trusted WHERE NOT credito_cerrado),
bucketed AS (
  SELECT *, CASE WHEN NumeroDiasMora = 999 THEN '999_especial' WHEN NumeroDiasMora <= 0 THEN '000'
    WHEN NumeroDiasMora <= 30 THEN '001_030' WHEN NumeroDiasMora <= 60 THEN '031_060'
    WHEN NumeroDiasMora <= 90 THEN '061_090' WHEN NumeroDiasMora <= 180 THEN '091_180'
    ELSE '181_mas' END AS bucket_mora
  FROM active)
"""

_MONEY = "COUNT(*) AS registros, SUM(ValorSaldoTotal) AS saldo_total, SUM(ValorMoraTotal) AS mora_total"

PARSE_INTEGER_FIELDS_SQL = ("SELECT NumeroDeObligacion, " + ", ".join(f"{_int(c)} AS {c}" for c in _S.integer_columns)
                            + " FROM portfolio_snapshot")
PARSE_MONEY_FIELDS_SQL = ("SELECT NumeroDeObligacion, " + ", ".join(f"{_amount(c)} AS {c}" for c in _S.amount_columns)
                          + " FROM portfolio_snapshot")
PARSE_DATE_FIELDS_SQL = ("SELECT NumeroDeObligacion, " + ", ".join(f"{_date(c)} AS {c}" for c in _S.date_columns)
                         + " FROM portfolio_snapshot")
AGE_AND_TERM_MONTHS_SQL = TRUSTED_SQL + """
SELECT NumeroDeObligacion, edad_cliente, antiguedad_credito_meses, meses_hasta_vencimiento FROM trusted"""
DELINQUENCY_BUCKETS_SQL = TRUSTED_SQL + "SELECT NumeroDeObligacion, NumeroDiasMora, bucket_mora FROM bucketed"
AGING_REPORT_SQL = TRUSTED_SQL + f"SELECT bucket_mora, {_MONEY} FROM bucketed GROUP BY 1 ORDER BY 1"
CLOSED_STATUS_SUMMARY_SQL = TRUSTED_SQL + f"""
SELECT credito_cerrado, {_MONEY}, COUNT(*) / SUM(COUNT(*)) OVER () AS pct_registros
FROM trusted GROUP BY 1 ORDER BY 1"""
STATE_SUBSTATE_BREAKDOWN_SQL = TRUSTED_SQL + f"""
SELECT Estado, SubEstado, {_MONEY}, AVG(NumeroDiasMora) AS avg_dias_mora
FROM active GROUP BY 1, 2 ORDER BY registros DESC, Estado NULLS FIRST, SubEstado NULLS FIRST"""
RATING_DELINQUENCY_STATS_SQL = TRUSTED_SQL + """
SELECT Calificacion, COUNT(*) AS registros, AVG(NumeroDiasMora) AS avg_dias_mora,
  CAST(quantile_disc(NumeroDiasMora, 0.5) AS INTEGER) AS p50_dias_mora,
  CAST(quantile_disc(NumeroDiasMora, 0.95) AS INTEGER) AS p95_dias_mora,
  SUM(ValorMoraTotal) AS mora_total
FROM active GROUP BY 1 ORDER BY 1 NULLS FIRST"""
QUALITY_RULE_COUNTS_SQL = TRUSTED_SQL + """
SELECT COUNT(*) AS total_rows,
  CAST(COUNT(*) FILTER (WHERE ValorLimite < 0) AS BIGINT) AS valor_limite_negativo,
  CAST(COUNT(*) FILTER (WHERE ValorSaldoTotal < 0) AS BIGINT) AS saldo_negativo,
  CAST(COUNT(*) FILTER (WHERE ValorMoraTotal < 0) AS BIGINT) AS mora_negativa,
  CAST(COUNT(*) FILTER (WHERE ValorCuota < 0) AS BIGINT) AS cuota_negativa,
  CAST(COUNT(*) FILTER (WHERE FechaDeOtorgamiento > FechaDeVencimiento) AS BIGINT) AS otorgamiento_posterior_vencimiento,
  CAST(COUNT(*) FILTER (WHERE FechaDeCancelacion < FechaDeOtorgamiento) AS BIGINT) AS cancelacion_anterior_otorgamiento,
  CAST(COUNT(*) FILTER (WHERE edad_cliente < 18 OR edad_cliente > 100) AS BIGINT) AS edad_fuera_rango_18_100,
  CAST(COUNT(*) FILTER (WHERE NumeroDiasMora = 999) AS BIGINT) AS numero_dias_mora_999
FROM trusted"""
AGING_BY_RATING_SQL = TRUSTED_SQL + f"""
SELECT Calificacion, bucket_mora, {_MONEY} FROM bucketed GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""
EXPOSURE_BY_SEGMENT_SQL = TRUSTED_SQL + f"""
SELECT TipoDeObligacion, Destino, {_MONEY},
  CAST(COUNT(*) FILTER (WHERE NumeroDiasMora >= 30 AND NumeroDiasMora <> 999) AS BIGINT) AS en_mora,
  COUNT(*) FILTER (WHERE NumeroDiasMora >= 30 AND NumeroDiasMora <> 999) / COUNT(*) AS pct_en_mora
FROM active GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
MONTHLY_SNAPSHOT_TREND_SQL = TRUSTED_SQL + """
SELECT Anio, Mes, COUNT(*) AS registros, CAST(COUNT(*) FILTER (WHERE NOT credito_cerrado) AS BIGINT) AS activos,
  SUM(ValorSaldoTotal) AS saldo_total, SUM(ValorMoraTotal) AS mora_total,
  CAST(COUNT(*) FILTER (WHERE NumeroDiasMora >= 30 AND NumeroDiasMora <> 999) AS BIGINT) AS en_mora
FROM trusted GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
CREDIT_RISK_LABEL_SQL = TRUSTED_SQL + """
SELECT trim(NumeroDeObligacion, ' ') AS NumeroDeObligacion, NumeroDiasMora, ValorMoraTotal,
  CASE WHEN COALESCE(NumeroDiasMora >= 30, false) OR COALESCE(ValorMoraTotal > 0, false) THEN 1 ELSE 0 END
    AS riesgo_crediticio_exp
FROM active WHERE NumeroDiasMora IS NULL OR NumeroDiasMora <> 999"""

NULL_BLANK_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(COUNT(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '') AS BIGINT) AS null_count, "
    f"COALESCE(COUNT(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '') / NULLIF(COUNT(*), 0), 0.0) AS null_pct "
    f"FROM portfolio_snapshot" for c in _S.raw_columns)
DUPLICATE_ROW_COUNT_SQL = (
    "SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows FROM (SELECT COUNT(*) AS n FROM "
    "portfolio_snapshot GROUP BY " + ", ".join(_S.nonsensitive_raw_columns) + ")")
CATEGORY_CARDINALITY_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, COUNT(DISTINCT {c}) AS distinct_count FROM portfolio_snapshot"
    for c in _S.profiled_categories)
STATUS_VALUE_COUNTS_SQL = "SELECT \"column\", value, count FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column, {c} AS value, COUNT(*) AS count FROM portfolio_snapshot GROUP BY {c}"
    for i, c in enumerate(_S.status_columns)) + ") ORDER BY pos, count DESC, value NULLS FIRST"
UNKNOWN_CODE_CHECK_SQL = "SELECT \"column\", value, count FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column, trim({c}, ' ') AS value, COUNT(*) AS count FROM portfolio_snapshot "
    f"WHERE trim({c}, ' ') IS NULL OR trim({c}, ' ') NOT IN ({', '.join(repr(v) for v in codes)}) GROUP BY 3"
    for i, (c, codes) in enumerate(_S.known_codes.items())) + ") ORDER BY pos, count DESC, value NULLS FIRST"
