"""DataFrame operators. Column names are parameters, so they work on any table of entities, periods and scores."""
