"""End-to-end workflows that combine operators and models for any table with an id and a target."""
