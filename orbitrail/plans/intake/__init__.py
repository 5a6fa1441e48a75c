"""Jobs and reports for incoming data: polls, raw messages and the flat position feed."""
