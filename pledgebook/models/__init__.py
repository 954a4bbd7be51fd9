"""Statistical models of credit risk and payment behaviour."""
