"""Models trained on fleet history for capacity planning and early warning."""
