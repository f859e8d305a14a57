"""The staging layer built on bronze: current typed entries, version history, and merges."""
