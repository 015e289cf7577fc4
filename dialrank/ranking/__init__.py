"""Weekly rank computation, alternative ranking methods and analysis of ranks over time."""
