"""Tests for the shoplens library."""
