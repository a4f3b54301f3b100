"""Cleaning rules that turn raw listings into catalogue tracks, and audit reports on their effects."""
