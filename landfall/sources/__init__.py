"""Inputs: tables, landing logs and counted lines, folder streams, job settings."""
