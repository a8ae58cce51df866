"""Models trained on the API log that can be saved and applied later."""
