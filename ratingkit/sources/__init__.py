"""Table readers and writers, and the versioned tables jobs commit to."""
