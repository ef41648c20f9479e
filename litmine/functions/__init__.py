"""Column-level building blocks: the four rule shapes and the vocabularies they run."""
