"""Jobs: one function per business question, taking (spark, root) and returning a
DataFrame, with the question's parameters and its expected-result SQL."""
