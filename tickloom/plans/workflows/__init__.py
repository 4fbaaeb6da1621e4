"""Job orchestration for bootstrapping an installation and running its hourly pipeline."""
