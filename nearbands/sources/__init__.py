"""Readers that turn raw inputs into keyed DataFrames."""
