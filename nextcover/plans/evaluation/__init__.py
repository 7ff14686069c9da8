"""Score fusion, ranking metrics and diagnostics for the evaluation log."""
