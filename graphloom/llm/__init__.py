"""Operators that turn raw documents and pages into language-model training data."""
