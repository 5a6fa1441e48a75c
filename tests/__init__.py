"""Test suite for orbitrail."""
