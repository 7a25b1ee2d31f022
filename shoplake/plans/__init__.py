"""Jobs composed from the operators, each answering one question."""
