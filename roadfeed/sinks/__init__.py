"""Writers for history, current state, messages, rejects and the delivery audit."""
