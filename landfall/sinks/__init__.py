"""Outputs: idempotent per-batch table writes, the target table and the JDBC append."""
