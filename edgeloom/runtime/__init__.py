"""What jobs need from their surroundings: the session, file systems and shared scratch space."""
