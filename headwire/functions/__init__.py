"""Native column expressions for timestamps, text, URLs and display formatting."""
