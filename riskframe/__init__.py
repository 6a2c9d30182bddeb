"""Loan-portfolio profiling, cleaning, validation and risk classification on Spark."""

from riskframe.spec import CREDIT, PortfolioSpec, RunConfig

__all__ = ["CREDIT", "PortfolioSpec", "RunConfig"]
