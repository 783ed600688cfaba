"""Models trained on bars, features and headlines. Training is distributed, and models are stored in a registry."""
