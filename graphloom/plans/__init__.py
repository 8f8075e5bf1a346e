"""Multi-stage plans: attention layers, full-graph inference, gradients and training."""
