"""End-to-end queries over a folder of input tables, each with DuckDB SQL that states its result."""
