"""Scalar column expressions used by every workload (see ``expressions``)."""
