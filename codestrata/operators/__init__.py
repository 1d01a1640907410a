"""DataFrame transformations. Each processes any number of projects in a single query plan."""
