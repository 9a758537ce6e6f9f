"""Composable DataFrame-to-DataFrame operators. They take no paths and write no output."""
