"""Analyses of the five workloads, each a lazy DataFrame plan."""
