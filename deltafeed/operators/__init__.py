"""DataFrame operators: change selection, paging, projection, joins, nesting and versions."""
