"""Table builders of the silver, gold, mart and dashboard layers."""
