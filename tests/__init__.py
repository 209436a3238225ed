"""Test suite for rowferry."""
