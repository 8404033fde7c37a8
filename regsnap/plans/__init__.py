"""The jobs, one function per job taking the session and the input folder."""
