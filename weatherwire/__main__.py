from weatherwire.cli import main

main()
