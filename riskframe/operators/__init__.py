"""DataFrame -> DataFrame operators: cleaning, profiling, portfolio reports, modelling, evaluation."""
