"""Models trained on the sales fact: customer segments, demand and cancellation risk."""
