"""What every job needs from its surroundings: a session, paths, and room for interim results."""
