"""Feature encoding, learners, model selection and model persistence on top of Spark ML."""
