"""Rating models. Training and scoring are distributed; only model parameters are collected."""
