"""Read target tables, check definitions and suite files, and write job outputs."""
