"""Table operations, joins, merge and change-feed operators over DataFrames."""
