"""Order-line warehouse jobs on Spark: cleaning, star schema, quality gate, reports."""
