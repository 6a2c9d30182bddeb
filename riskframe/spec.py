"""Column roles, rules and run settings of a portfolio snapshot.

Operators never hard-code a column name: they take a ``PortfolioSpec``.  The
``CREDIT`` preset describes the monthly credit-obligation snapshot this library
was built for (Spanish source-system column names, cut-off 2026-04-30).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The 32 raw columns of a snapshot file, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "Anio", "Mes", "TipoDeRegistro", "TipoDeSujeto", "NombreCompleto",
    "Identificacion6", "Identificacion2", "FechaDeNacimiento", "Sexo",
    "TipoDeObligacion", "Moneda", "NumeroDeObligacion", "FechaDeOtorgamiento",
    "FechaDeVencimiento", "PeriodoDePago", "Estado", "SubEstado", "Calificacion",
    "NumeroDiasMora", "ValorLimite", "ValorSaldoTotal", "ValorMoraTotal",
    "ValorCuota", "TipoDeDeudor", "Cod_Activo", "FechaInicioMoraK",
    "FechaInicioMoraI", "Destino", "tipo_prestamo", "FechaUltimoPagoK",
    "FechaUltimoPagoI", "FechaDeCancelacion",
)

# Raw columns parsed as 32-bit integers, as amounts (doubles) and as dates.
INTEGER_COLUMNS = ("Anio", "Mes", "NumeroDiasMora")
AMOUNT_COLUMNS = ("ValorLimite", "ValorSaldoTotal", "ValorMoraTotal", "ValorCuota")
DATE_COLUMNS = (
    "FechaDeNacimiento", "FechaDeOtorgamiento", "FechaDeVencimiento",
    "FechaInicioMoraK", "FechaInicioMoraI", "FechaUltimoPagoK",
    "FechaUltimoPagoI", "FechaDeCancelacion",
)

# Columns that identify a person or a loan; never reach a model or a report.
SENSITIVE_COLUMNS = ("NombreCompleto", "Identificacion6", "Identificacion2", "NumeroDeObligacion")

# Outcome columns that would leak the label into a model.
LEAKAGE_COLUMNS = (
    "Estado", "SubEstado", "Calificacion", "NumeroDiasMora", "ValorMoraTotal",
    "FechaInicioMoraK", "FechaInicioMoraI", "FechaUltimoPagoK",
    "FechaUltimoPagoI", "FechaDeCancelacion",
) + SENSITIVE_COLUMNS

# Categorical columns profiled for cardinality.
PROFILED_CATEGORIES = (
    "TipoDeRegistro", "TipoDeSujeto", "Sexo", "TipoDeObligacion", "Moneda",
    "PeriodoDePago", "Estado", "SubEstado", "Calificacion", "TipoDeDeudor",
    "Cod_Activo", "Destino", "tipo_prestamo",
)

# Model predictors: 10 categorical then 8 numeric, in feature-vector order.
CATEGORICAL_PREDICTORS = (
    "Sexo", "TipoDeRegistro", "TipoDeSujeto", "TipoDeObligacion", "Moneda",
    "PeriodoDePago", "TipoDeDeudor", "Cod_Activo", "Destino", "tipo_prestamo",
)
NUMERIC_PREDICTORS = (
    "ValorLimite", "ValorSaldoTotal", "ValorCuota", "edad_cliente",
    "antiguedad_credito_meses", "meses_hasta_vencimiento", "ratio_utilizacion",
    "ratio_cuota_saldo",
)

# Status columns reported as value counts.
STATUS_COLUMNS = ("Estado", "SubEstado", "Calificacion")

# Known code lists of the status columns.
KNOWN_CODES = {
    "Estado": ("VIG", "CAN"),
    "SubEstado": ("VIG", "CAS", "VOL", "MOR", "CJU"),
    "Calificacion": ("A1", "A2", "B", "C1", "C2", "D1", "D2", "E"),
}

# Delinquency buckets: (upper bound of days past due, label); first match wins.
BUCKET_EDGES = ((0, "000"), (30, "001_030"), (60, "031_060"), (90, "061_090"), (180, "091_180"))
BUCKET_OVERFLOW = "181_mas"
BUCKET_SPECIAL = "999_especial"


@dataclass(frozen=True)
class PortfolioSpec:
    """Names, roles and business rules of one kind of snapshot."""

    raw_columns: tuple[str, ...] = RAW_COLUMNS
    integer_columns: tuple[str, ...] = INTEGER_COLUMNS
    amount_columns: tuple[str, ...] = AMOUNT_COLUMNS
    date_columns: tuple[str, ...] = DATE_COLUMNS
    sensitive_columns: tuple[str, ...] = SENSITIVE_COLUMNS
    leakage_columns: tuple[str, ...] = LEAKAGE_COLUMNS
    profiled_categories: tuple[str, ...] = PROFILED_CATEGORIES
    categorical_predictors: tuple[str, ...] = CATEGORICAL_PREDICTORS
    numeric_predictors: tuple[str, ...] = NUMERIC_PREDICTORS
    status_columns: tuple[str, ...] = STATUS_COLUMNS
    known_codes: dict = field(default_factory=lambda: dict(KNOWN_CODES))

    cutoff: _dt.date = _dt.date(2026, 4, 30)
    date_formats: tuple[str, ...] = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")
    thousands_separator: str = ","

    # Source columns with a business meaning.
    year_col: str = "Anio"
    month_col: str = "Mes"
    key_col: str = "NumeroDeObligacion"
    borrower_col: str = "Identificacion6"
    rating_col: str = "Calificacion"
    state_col: str = "Estado"
    substate_col: str = "SubEstado"
    product_col: str = "TipoDeObligacion"
    purpose_col: str = "Destino"
    days_col: str = "NumeroDiasMora"
    limit_col: str = "ValorLimite"
    balance_col: str = "ValorSaldoTotal"
    arrears_col: str = "ValorMoraTotal"
    installment_col: str = "ValorCuota"
    birth_col: str = "FechaDeNacimiento"
    origination_col: str = "FechaDeOtorgamiento"
    maturity_col: str = "FechaDeVencimiento"
    cancellation_col: str = "FechaDeCancelacion"
    arrears_start_cols: tuple[str, ...] = ("FechaInicioMoraK", "FechaInicioMoraI")
    last_payment_cols: tuple[str, ...] = ("FechaUltimoPagoK", "FechaUltimoPagoI")

    # Derived trusted columns.
    cutoff_col: str = "fecha_corte"
    closed_col: str = "credito_cerrado"
    age_col: str = "edad_cliente"
    tenure_col: str = "antiguedad_credito_meses"
    term_col: str = "meses_hasta_vencimiento"
    utilization_col: str = "ratio_utilizacion"
    installment_ratio_col: str = "ratio_cuota_saldo"
    bucket_col: str = "bucket_mora"

    # Label rule: special code dropped; days >= threshold or arrears > 0 is risky.
    label_col: str = "riesgo_crediticio_exp"
    special_days_code: int = 999
    risky_days: int = 30
    bucket_edges: tuple = BUCKET_EDGES
    bucket_overflow: str = BUCKET_OVERFLOW
    bucket_special: str = BUCKET_SPECIAL
    label_rule_text: str = "NumeroDiasMora >= 30 or ValorMoraTotal > 0"
    label_status_text: str = "experimental"
    scope_text: str = "classification at cut-off date"

    missing_token: str = "__MISSING__"
    age_range: tuple[int, int] = (18, 100)

    @property
    def derived_columns(self) -> tuple[str, ...]:
        return (
            self.cutoff_col, self.closed_col, self.age_col, self.tenure_col,
            self.term_col, self.utilization_col, self.installment_ratio_col,
        )

    @property
    def trusted_columns(self) -> tuple[str, ...]:
        return self.raw_columns + self.derived_columns

    @property
    def predictors(self) -> tuple[str, ...]:
        return self.categorical_predictors + self.numeric_predictors

    @property
    def nonsensitive_raw_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.raw_columns if c not in self.sensitive_columns)


@dataclass(frozen=True)
class RunConfig:
    """Settings of one modelling run."""

    run_id: str = "run"
    seed: int = 20260430
    salt: str = "20260430"
    test_size: float = 0.30
    sample_fraction: float = 1.0
    rf_trees: int = 40
    rf_max_depth: int = 8
    lr_max_iter: int = 30
    lr_reg_param: float = 0.01
    threshold: float = 0.5


CREDIT = PortfolioSpec()
