"""Tests for the LLM text preprocessing operators. All texts defined in this package are synthetic."""
