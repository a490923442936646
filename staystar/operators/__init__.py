"""Generic DataFrame operators: ranking, joins, history, measures and data checks."""
