"""Building blocks for streaming jobs: lifecycle, windowing and state."""
