"""Scalar and table functions, semi-structured helpers and text builders."""
