"""Builders for composable scalar Spark SQL expression strings."""
